"""Jobs: each reads a lake folder (see ``medlake.sources.tables``) and returns
the DataFrame of one published table.  Jobs only wire tables to operators."""
