"""End-to-end jobs. Each job takes the SparkSession and the folder holding the input tables
(plus settings), and returns a DataFrame; jobs that must leave a durable trace (ledger
versions, outboxes, audit files) write it under the session's checkpoint folder first."""
