"""Count the sightings in nested JSON capture messages, in batch and streaming jobs.

A device sends one message per *capture*. A capture lists *faces*, a face lists virtual ids, and
each listed id is one *sighting* of an *entity*.
"""

__version__ = "0.1.0"
