-- uses: panel
SELECT ein, tax_year,
       regexp_extract_all(
           translate(
               regexp_replace(mission, '[[:punct:]]', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ),
           '[^[:space:]]+'
       ) AS tokens,
       len(tokens)::INTEGER AS n_tokens
FROM panel
