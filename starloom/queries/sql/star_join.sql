SELECT * FROM star_lines
