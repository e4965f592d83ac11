"""DataFrame-in, DataFrame-out operators. They read nothing and write nothing themselves."""
