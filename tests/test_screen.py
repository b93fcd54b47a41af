import os

from candlewick.operators import dataset as ds
from candlewick.plans import model_reports
from candlewick.plans.common import bars


def test_model_screen_uses_latest_complete_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    screen = {r["symbol"]: r for r in model_reports.signal_screen(spark, folder).collect()}
    feats = ds.feature_rows(bars(spark, folder)).select("symbol", "date", "close").collect()
    by_symbol = {}
    for r in feats:
        by_symbol.setdefault(r["symbol"], []).append((r["date"], r["close"]))
    assert set(screen) == set(by_symbol)
    for sym, rows in by_symbol.items():
        rows.sort()
        last, prev = rows[-1][1], rows[-2][1] if len(rows) > 1 else None
        s = screen[sym]
        assert s["current_price"] == round(last, 6) and abs(s["target_price"] - round(last * 1.03, 6)) < 1e-9
        if prev is None:
            assert s["price_change_pct"] is None
        else:
            assert abs(s["price_change_pct"] - (last / prev - 1) * 100) < 1e-5
        assert 0.0 <= s["confidence"] <= 1.0 and s["signal"] == ("BUY" if s["confidence"] >= 0.5 else "HOLD")
