"""End-to-end jobs. Each job reads the tables of one folder and returns a
DataFrame; the load jobs also write their outputs."""
