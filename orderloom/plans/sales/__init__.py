"""The sales list, plus sales and profit reports from line level to yearly rollups."""
