"""mrrlens: subscription-business analytics as composable Spark DataFrame operators.

From five raw CRM tables (accounts, subscriptions, churn events, feature usage and
support tickets) the library derives recurring revenue and its segments, trial and
upgrade conversion, churn and support health, feature popularity and stickiness,
ticket topics, data-quality checks and account audits.

Sub-packages:

* ``sources``   -- declared raw schemas, readers and table writers.
* ``functions`` -- shared column expressions and the ticket-topic lexicon.
* ``operators`` -- DataFrame -> DataFrame models (staging, revenue, churn, ...).
* ``plans``     -- runnable jobs that read tables by path and compose operators.
* ``streaming`` -- Structured Streaming versions of staging, rules and support metrics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
