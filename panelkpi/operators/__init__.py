"""DataFrame-in, DataFrame-out building blocks of panel reports."""
