"""Zap payment analytics: flows, balances, amount quantiles and payment rings."""
