SELECT ts, epoch_seconds FROM plays
