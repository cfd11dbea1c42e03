"""The standard two-rate electricity tariff."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, when

# Prices per unit of load, and the inclusive range of peak hours.
PEAK_PRICE = 0.20
OFFPEAK_PRICE = 0.10
PEAK_HOURS = (17, 20)


def tariff_price(
    ts: Column | str,
    peak: float = PEAK_PRICE,
    offpeak: float = OFFPEAK_PRICE,
    peak_hours: tuple[int, int] = PEAK_HOURS,
) -> Column:
    """Return the peak or off-peak price for the hour of `ts`."""
    return when(hour(ts).between(*peak_hours), peak).otherwise(offpeak)
