-- uses: load_panel
SELECT * FROM load_panel
