"""paydecl: monthly payroll social-security declarations on Apache Spark.

The library turns the raw tables of a university HR system (employees, relatives,
declaration codes, pay runs, pay lines, concepts and their groups, positions,
leaves and stored settings) into one social-security declaration row per employee
and month, plus the side products a payroll team needs: control totals, exports,
stored tables, audits and reconciliation of two runs.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own column functions with exact decimal arithmetic. Nothing is collected to the
driver except the one-row settings table.

Packages:
    sources    reading the source tables with declared schemas; settings; sinks
    functions  column expressions shared by the operators (periods, identity, tags,
               money, the fixed-width record)
    operators  extraction, classification and sums, bases, caps, leaves, layouts,
               reports and reconciliation
    plans      the end-to-end declaration jobs and period publication
"""

__version__ = "0.1.0"
