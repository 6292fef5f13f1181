"""Hot and cold storage: archiving, retention and table layouts."""
