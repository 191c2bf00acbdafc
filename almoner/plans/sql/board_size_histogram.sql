-- uses: panel
SELECT size::INTEGER AS board_size, count(n_board) AS n
FROM range(41) AS sizes(size) LEFT JOIN panel ON n_board = size
GROUP BY size
