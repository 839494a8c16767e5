"""DataFrame operators of the attribution pipeline and its reports."""
