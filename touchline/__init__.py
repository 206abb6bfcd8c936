"""Touchline turns live match events into reward offers for players with open bets."""

__version__ = "0.1.0"
