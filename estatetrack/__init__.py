"""Listing analytics on Spark.

Turns stored crawl pages of a second-hand housing site into typed daily listing
snapshots, finds the listings that were added, removed or repriced from one day
to the next, and computes market statistics, trend series, crawl coverage and a
daily digest. Every job is a DataFrame transformation over all cities and days
at once; nothing is collected to the driver.
"""

__version__ = "0.1.0"
