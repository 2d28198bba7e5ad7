from pyspark.sql import functions as F

from tarmac.plans import reports
from tests.oracle import assert_same


def test_carrier_delay_rates(spark, mid_dir):
    assert_same(reports.carrier_delay_rates(spark, mid_dir), mid_dir, reports.CARRIER_DELAY_RATES_SQL)


def test_carrier_delay_rates_odd(spark, odd_dir):
    assert_same(reports.carrier_delay_rates(spark, odd_dir), odd_dir, reports.CARRIER_DELAY_RATES_SQL)


def test_airport_monthly_delay_rate(spark, odd_dir):
    assert_same(reports.airport_monthly_delay_rate(spark, odd_dir), odd_dir,
                reports.AIRPORT_MONTHLY_DELAY_RATE_SQL)


def test_monthly_flight_volume(spark, odd_dir):
    assert_same(reports.monthly_flight_volume(spark, odd_dir), odd_dir, reports.MONTHLY_FLIGHT_VOLUME_SQL)


def test_time_block_delays(spark, odd_dir):
    assert_same(reports.time_block_delays(spark, odd_dir), odd_dir, reports.TIME_BLOCK_DELAYS_SQL)


def test_delay_histogram(spark, odd_dir):
    df = reports.delay_histogram(spark, odd_dir)
    assert_same(df, odd_dir, reports.DELAY_HISTOGRAM_SQL)
    assert abs(df.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_class_balance(spark, odd_dir):
    assert_same(reports.class_balance(spark, odd_dir), odd_dir, reports.CLASS_BALANCE_SQL)


def test_top_delay_airports(spark, mid_dir):
    assert_same(reports.top_delay_airports(spark, mid_dir), mid_dir, reports.TOP_DELAY_AIRPORTS_SQL)


def test_route_delay_ranking(spark, mid_dir):
    assert_same(reports.route_delay_ranking(spark, mid_dir), mid_dir, reports.ROUTE_DELAY_RANKING_SQL)


def test_seasonal_delay_profile(spark, odd_dir):
    df = reports.seasonal_delay_profile(spark, odd_dir)
    assert_same(df, odd_dir, reports.SEASONAL_DELAY_PROFILE_SQL)


def test_approx_distinct_aircraft_close_to_exact(spark, mid_dir):
    from tests.oracle import duck
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_aircraft(spark, mid_dir).collect()}
    exact = duck(mid_dir).execute(
        "SELECT OP_UNIQUE_CARRIER, YEAR, count(DISTINCT NULLIF(trim(TAIL_NUM), '')) FROM flights GROUP BY 1, 2"
    ).fetchall()
    assert len(est) == len(exact)
    for carrier, year, n in exact:
        e = est[(carrier, year)]
        assert (n == 0 and e == 0) or abs(e - n) <= 0.1 * n


def test_chi_square_matches_direct_formula(spark, small_dir):
    from tests.oracle import duck
    from tarmac.functions.stats import chi_square_sf
    got = {r["feature"]: r for r in reports.chi_square_tests(spark, small_dir).collect()}
    con = duck(small_dir)
    for feature in reports.CHI_SQUARE_FEATURES:
        cells = con.execute(f"""
            WITH f AS (SELECT DISTINCT flight_id, {feature} AS v,
                         CASE WHEN CANCELLED = 1 THEN 2 WHEN DEP_DELAY >= 15 THEN 1 ELSE 0 END AS label FROM flights)
            SELECT v, label, count(*) FROM f GROUP BY 1, 2""").fetchall()
        cats = sorted({c[0] for c in cells}, key=str)
        labels = sorted({c[1] for c in cells})
        obs = {(c[0], c[1]): c[2] for c in cells}
        n = sum(obs.values())
        rows = {v: sum(obs.get((v, l), 0) for l in labels) for v in cats}
        cols = {l: sum(obs.get((v, l), 0) for v in cats) for l in labels}
        stat = sum((obs.get((v, l), 0) - rows[v] * cols[l] / n) ** 2 / (rows[v] * cols[l] / n)
                   for v in cats for l in labels)
        dof = (len(cats) - 1) * (len(labels) - 1)
        assert got[feature]["dof"] == dof
        assert abs(got[feature]["statistic"] - stat) <= 1e-6 * max(1.0, stat)
        assert abs(got[feature]["p_value"] - chi_square_sf(stat, dof)) < 1e-9


def test_chi_square_sf_known_values():
    from tarmac.functions.stats import chi_square_sf
    # Textbook critical values: P(X >= 3.841) = 0.05 with 1 degree, 5.991 with 2.
    assert abs(chi_square_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi_square_sf(5.991464547107979, 2) - 0.05) < 1e-9
    assert abs(chi_square_sf(18.307038053275146, 10) - 0.05) < 1e-9
    assert chi_square_sf(0.0, 3) == 1.0


def test_airport_delay_trend(spark, odd_dir):
    assert_same(reports.airport_delay_trend(spark, odd_dir), odd_dir, reports.AIRPORT_DELAY_TREND_SQL)
