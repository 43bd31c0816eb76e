-- The statements in this folder bear the names of CDM tables. A statement that uses them first makes all
-- that it uses afterwards read the converted rows instead of the stored ones.
-- uses: load_persons
SELECT * FROM load_persons
