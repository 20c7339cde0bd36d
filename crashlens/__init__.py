"""crashlens: relate road crashes to the weather and ozone of the day they happened.

The library turns landed service responses (daily weather, crash lists, per-case
detail documents and daily air-sensor pages) into four stored tables, enriches
crashes with their dates incrementally, and reports crash frequency and severity
by precipitation and ozone band. Every step is a Spark DataFrame plan:

* ``crashlens.sources``   - reading landed responses, validation, bulk lookups
* ``crashlens.functions`` - column expressions (bands, dates, JSON numbers, geo)
* ``crashlens.operators`` - DataFrame -> DataFrame building blocks
* ``crashlens.plans``     - jobs of ``(spark, source_dir)`` wiring operators to tables
* ``crashlens.streaming`` - Structured Streaming versions of the stored-table upserts
"""

__version__ = "0.1.0"
