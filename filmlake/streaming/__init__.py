"""Streaming maintenance of the star while crawl responses keep landing."""
