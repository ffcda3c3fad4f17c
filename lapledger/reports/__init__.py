"""The thirteen standard reports over the operational tables, and ad hoc SQL."""
