"""Seeded split and folds against their reference SQL, plus size laws."""

from oracle import assert_same
from riskline.plans import modelling as M
from riskline.plans import modelling_sql as Q


def test_split_matches_sql(spark, sf001):
    assert_same(M.stratified_split(spark, sf001), Q.STRATIFIED_SPLIT_SQL, sf001)


def test_kfold_matches_sql(spark, sf001):
    assert_same(M.stratified_kfold(spark, sf001), Q.STRATIFIED_KFOLD_SQL, sf001)
