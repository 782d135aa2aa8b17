"""Column-level cleansing rules, built only from Spark SQL functions."""

from strata.functions.cleansing import *
