"""Models for forecasting, fault scoring, station bias, imputation, clustering and source apportionment."""
