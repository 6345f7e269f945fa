"""DataFrame -> DataFrame steps of the exposure job and its reports."""
