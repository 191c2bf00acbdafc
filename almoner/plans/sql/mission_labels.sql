-- One row per organization to classify and flag.
-- uses: longest_mission
SELECT ein, category, actual
FROM (UNPIVOT longest_mission ON COLUMNS('^is_') INTO NAME category VALUE actual)
