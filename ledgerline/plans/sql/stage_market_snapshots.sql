-- needs: staged_snapshots
-- The staging table: every staged snapshot row.
SELECT * FROM staged_snapshots
