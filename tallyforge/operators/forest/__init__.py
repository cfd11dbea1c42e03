"""Random forests of fully grown trees with exact splits, stored as node tables.

`fitting` resamples the rows (`bootstrap`), splits large nodes with Spark (`upper_splits`) and
grows each small node within a single task (`subtrees`). Both use the same split `rule`. `model`
handles prediction.

MLlib's forests bin each feature coarsely, cap depth at 30 and must fit in one process, so they
cannot grow a leaf per customer or find a split threshold that isolates a rare class.
"""
