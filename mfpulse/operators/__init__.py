"""Lazy DataFrame operators of the fund analytics."""
