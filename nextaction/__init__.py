"""nextaction: business rules applied to card-activity event streams, on Spark.

Events arrive as JSON messages (a broker topic, or files standing in for it).
Each event gets a repeatable confidence score, a rule set chooses its next
action, and one compact JSON response is written per message.  Rules are plain
Spark column expressions or a rule table joined by category, so one definition
runs in batch jobs, in Structured Streaming and from SQL.

Sub-packages:

* ``functions`` - column-level building blocks: scoring, JSON codec, dates.
* ``operators`` - DataFrame -> DataFrame jobs: rules, decision tables,
  delivery checks, reports and sketches.
* ``sources``   - table readers, stream sources and sinks, event generators.
* ``streaming`` - long-running decision services with checkpointed progress.
* ``plans``     - named jobs over a folder of tables, one function per job.
"""

from nextaction.operators.rules import DEFAULT_OUTCOME, Rule, RuleSet, apply_rules

__all__ = ["DEFAULT_OUTCOME", "Rule", "RuleSet", "apply_rules"]
