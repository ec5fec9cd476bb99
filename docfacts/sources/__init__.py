"""Sources and sinks: table readers with explicit schemas, file formats, stores."""
