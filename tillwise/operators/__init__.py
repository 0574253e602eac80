"""Generic DataFrame operators that do not depend on a specific schema.

Results remain exact under heavy key skew.
"""
