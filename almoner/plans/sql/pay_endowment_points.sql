-- uses: panel
SELECT ein, tax_year, highest_comp, current_endowment FROM panel WHERE current_endowment > 0
