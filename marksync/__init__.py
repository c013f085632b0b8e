"""marksync: derive final grades from learning-platform tables and reconcile them with a
student-records service (the registrar), as Spark DataFrame jobs.

Layout:

* ``sources``   - declared table schemas, loading, validation and sinks.
* ``functions`` - column expressions: course keys, dates, request bodies, reply parsing,
  and skew-safe row numbering.
* ``operators`` - DataFrame -> DataFrame building blocks (eligibility, evidence, grading,
  postings, replies, ledger updates, course state, legacy linkage, reports).
* ``plans``     - end-to-end jobs over a table folder: scheduled and on-demand posting,
  backlog resolve/drain/settle, legacy re-posts, course opening and restore.
* ``streaming`` - Structured Streaming versions of the posting and settlement jobs.
"""

from marksync.config import Config

__all__ = ["Config"]
