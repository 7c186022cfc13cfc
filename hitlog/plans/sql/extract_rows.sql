-- Every extract line typed.
WITH @typed_extract@
SELECT * FROM typed_extract
