"""Structured Streaming jobs that incrementally update a stored table as files arrive.

Each job takes ``(spark, source, output)``, where ``source`` is a folder of feeds. It processes all
available files and returns the table. Rerunning with the same ``output`` resumes from the
checkpoint. With ``Pace(interval=...)``, the job runs until its query is stopped.

No job uses a watermark, so late rows and duplicates are handled correctly regardless of delay.
"""
