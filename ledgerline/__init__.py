"""ledgerline: Spark jobs that turn raw exchange landing tables into typed facts and marts.

Raw trades, peer-to-peer transfers, users and tokens are cleaned into two fact tables, which feed
token market-share marts, per-user trading summaries, cohort retention, a cross-product adoption
funnel and a data-quality report. Every transformation is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans and distributes all of the work.

Layout:

- ``functions``: column expressions (white-space trimming, number and time parsing, period ids).
- ``sources``: raw schemas and readers, the versioned table store and keyed upserts.
- ``operators``: staging, facts, marts, quality checks and data assertions.
- ``plans``: runnable jobs that read a folder of raw tables and store their results.
- ``streaming``: Structured Streaming loads that keep facts and marts current as files arrive.
"""

__version__ = "0.1.0"
