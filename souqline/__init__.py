"""souqline: Spark jobs for sales-lead, call-centre and cash-on-delivery fulfilment analytics.

The package turns hand-typed operational sheets (lead tabs, order lists, dispatch
registers, phone-system logs, CRM exports and courier answers) into typed tables
and reports.  Every job is a DataFrame plan: Catalyst prunes columns, pushes
filters into the Parquet scan and runs aggregations as partial + final stages.

Layout:

* ``sources``   - reading the landed tables and writing snapshots, routed outputs
                  and appended histories.
* ``functions`` - Column expressions for the recurring cleaning rules (text
                  normalisation, day-first dates, amounts, phones).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (as-of team,
                  fill down/up, global ordering, fuzzy catalogue match, graph
                  components, tracking payload flattening).
* ``plans``     - the reports and tables users ask for, one function per job
                  taking ``(spark, root)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
