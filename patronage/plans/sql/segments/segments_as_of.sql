-- uses: rescored = scored(measured: earlier_measures)
SELECT * EXCLUDE (population) FROM rescored
