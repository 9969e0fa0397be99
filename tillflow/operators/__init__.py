"""DataFrame-to-DataFrame operators. None of them collects fact rows to the
driver; each is a lazy plan that Catalyst optimises as a whole."""
