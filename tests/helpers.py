import datetime as dt

from pyspark.sql import functions as F

D0 = dt.date(2024, 1, 1)


def bars_df(spark, closes_by_symbol, start=D0, volume=1000.0):
    """Bars with consecutive dates for each symbol's closes (open/high/low follow close)."""
    rows = []
    for sym, closes in closes_by_symbol.items():
        for i, c in enumerate(closes):
            c = float(c)
            rows.append((sym, start + dt.timedelta(days=i), c, c, c, c, float(volume)))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                       "close double, volume double")


def numbered(spark, closes_by_symbol, **kw):
    from candlewick.operators.bars import number_bars
    return number_bars(bars_df(spark, closes_by_symbol, **kw))


def col_list(df, col, order="date"):
    return [r[col] for r in df.orderBy(order).select(col).collect()]


def approx_list(values, digits=6):
    return [None if v is None else round(v, digits) for v in values]


def first_row(df):
    return df.first().asDict()


__all__ = ["F", "bars_df", "numbered", "col_list", "approx_list", "first_row"]
