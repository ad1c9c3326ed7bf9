-- The cleaned rows of the later deliveries, under the extract's column names.
-- uses: checked_increments
SELECT * EXCLUDE (outcome) FROM checked_increments WHERE outcome = 'kept'
