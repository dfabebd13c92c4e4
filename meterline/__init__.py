"""meterline: taxi-trip data on Spark, from raw exports to fare quotes.

Packages:
    sources    readers and writers for bronze files and the stored layers
    functions  column expressions (conversion, keys, calendar, distances)
    operators  DataFrame operators (cleaning, star schema, features,
               quantiles, profiles, quotes, reports)
    models     MLlib fare models, metrics and saved-model handling
    plans      query functions over stored tables, and storage-to-storage jobs
    streaming  Structured Streaming jobs for loads and quotes
"""

__version__ = "0.1.0"
