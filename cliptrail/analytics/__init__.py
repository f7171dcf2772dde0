"""Reports built on the weekly tables.

Posts are identified by share_url. The tables contain duplicate rows and multiple visits per post,
so reports count each post once and use the maximum value of each counter.
"""
