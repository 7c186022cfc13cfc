-- Typed extract rows at or after the history cutoff.
WITH @typed_extract@
SELECT * FROM typed_extract WHERE time >= TIMESTAMPTZ '2025-01-23 21:00:00+00:00'
