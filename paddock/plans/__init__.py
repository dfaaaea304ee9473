"""The jobs.

* ``ingest``: raw deliveries into the processed layer (whole-table and race-partition loads, one delivery
  of all datasets, every delivery with restart, strict checks, raw-table registration).
* ``marts``: the wide race results table and the rescored top-ten finishes.
* ``standings``, ``dominance``: season standings and all-time dominance reports with season trends.
* ``careers``, ``seasons``: driver, team, venue and season reports.
* ``laps``, ``pits``: lap-time, pit-stop and qualifying analytics.
* ``audit``: load audits, data quality, the row-level results merge and the versioned driver history.
* ``graphs``, ``model``: team-mate communities, finishing-order PageRank and the finish-position model.

Each job has a ``run_<name>(spark, tables_dir)`` entry point over a folder of raw tables.
"""
