ORACLE_SQL = {}
