"""Analytics on the silver tables, implemented as DataFrame transformations.

Throughout, `facts` has one row per movie and listed day, so a window partitioned by movie is bounded
by the number of days. Null popularity sorts highest, and ranking ties are broken by the lower id.
"""
