import math


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(seq, digits=6):
    """Order-insensitive, rounded view of result rows."""
    return sorted(
        (tuple(norm(x, digits) for x in r) for r in seq),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def duckdb_rows(folder, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["car_tests", "profiles", "profile_exports"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()
