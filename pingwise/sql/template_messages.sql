-- Category template naming the shop.
SELECT request_id,
       CASE WHEN lower(poi.category) IN ('ristorante', 'bar', 'abbigliamento', 'supermercato') THEN lower(poi.category)
            ELSE 'generic' END AS template,
       replace(CASE lower(poi.category)
         WHEN 'ristorante' THEN 'Il menu del giorno di {name} è pronto. Tavolo libero, buon appetito!'
         WHEN 'bar' THEN 'Un espresso da {name}? Il bancone si trova dietro la prossima curva.'
         WHEN 'abbigliamento' THEN '{name} ha rinnovato la vetrina: trova la tua taglia prima che finisca.'
         WHEN 'supermercato' THEN 'Manca qualcosa in frigo? {name} è aperto e sulla tua strada.'
         ELSE 'Oggi {name} ha una sorpresa per chi entra. Bastano due minuti.' END, '{name}', coalesce(poi.name, '')) AS message
FROM message_requests
