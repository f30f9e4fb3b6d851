"""The crawl, record transformations and the loads built from them."""
