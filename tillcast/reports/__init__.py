"""Data profiling and forecast accuracy reports. Each takes DataFrames and returns a DataFrame.

Where possible, reports pre-aggregate by store before joining the store table. Both sides of the join then
have one row per store, which avoids skew from hot keys.
"""
