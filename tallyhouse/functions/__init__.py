"""SQL expression helpers for dates, monetary amounts and codes.

The helpers accept and return SQL strings. Spark parses a whole expression in one call, whereas each `Column`
operator needs several JVM round trips, which adds up to seconds for the wider models.
"""
