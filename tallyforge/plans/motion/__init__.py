"""Step detection, gait analysis and activity recognition for accelerometer recordings."""
