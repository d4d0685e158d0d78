"""Generic DataFrame operators that remain distributed under key skew."""
