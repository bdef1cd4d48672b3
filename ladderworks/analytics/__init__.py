"""Reports over player records and the update log, implemented as DataFrame transformations."""
