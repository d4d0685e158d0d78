"""Typed staging views and their downstream marts, with full and incremental builds."""
