"""The flagship genre report against its SQL statement on three data sets."""

from mixgrid.plans import catalog as pc
from oracle import assert_matches_sql


def test_genre_report_matches_sql(spark, sf_small, sf_mid, odd_dir):
    for d in (sf_small, sf_mid, odd_dir):
        assert_matches_sql(pc.catalog_genre_report(spark, d), d, pc.GENRE_REPORT_SQL)
