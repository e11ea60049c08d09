"""cartwheel: retail order analytics on Spark DataFrames.

Operators take DataFrames (table snapshots and command tables) and return
DataFrames. Jobs in ``cartwheel.plans`` read a folder of Parquet snapshots and
run one operator with its standard parameters.
"""

__version__ = "0.1.0"
