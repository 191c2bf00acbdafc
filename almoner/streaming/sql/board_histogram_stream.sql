-- uses: board_size_histogram
SELECT * FROM board_size_histogram
