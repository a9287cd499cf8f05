"""Structured Streaming jobs that incrementally update result tables as files arrive.

Each job returns a configured ``DataStreamWriter``. Start it with any trigger, or pass it to
``LandingZone.drain`` to process all available data and stop.
"""
