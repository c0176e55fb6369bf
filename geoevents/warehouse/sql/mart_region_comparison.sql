select * exclude (cell_row, cell_column, risk_level) from cells
