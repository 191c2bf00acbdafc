-- One row per panel row and flag.
-- uses: panel
UNPIVOT (SELECT ein, COLUMNS('^is_') FROM panel) ON COLUMNS('^is_') INTO NAME category VALUE ticked
