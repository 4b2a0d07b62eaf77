"""Network-flow intrusion detection on Spark.

Packets become bidirectional flows, flows are cleaned and scored, counters are
kept per host pair in 10 s event-time windows and ordered rules turn them into
alerts. Every step is a DataFrame-to-DataFrame function, so the same code runs
over stored tables and over Structured Streaming sources.
"""

__version__ = "0.1.0"
