"""Named jobs over a folder of card-activity tables.

Each public function takes ``(spark, folder)`` - the folder holding
``event_messages``, ``card_events``, ``event_scores``, ``rule_sets`` and
``events`` as Parquet - and returns a DataFrame.  Jobs that write (audit
tables, quarantines, stream sinks) write under a fresh folder beneath the
session's shared checkpoint root and return a read of what they wrote.
"""
