-- uses: load_visits
SELECT * FROM load_visits
